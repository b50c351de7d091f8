from copaylake.llm.definitions import BOILERPLATE_FREE_TEXTS
from copaylake.llm.line_dedup import drop_boilerplate_lines
from copaylake.llm.queries import boilerplate_free_texts
from copaylake.llm.url_filter import url_host
from tests.llm.support import (
    assert_matches_reference_sql,
    assert_input_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support.plans import get_explain_output


def test_drops_only_lines_repeated_within_same_source(spark):
    cases = [
        ("a", "Menu\nfirst\n\nhalf", "first\n\nhalf"),
        ("a", "second\n Menu\r\n\nMenu\nhalf", "second\n\nhalf"),
        ("a", "Menu", ""),
        ("a", "Menu", ""),
        ("a", "half\nhalf\nhalf\nMenu\n", "half\nhalf\nhalf\n"),
        ("a", "half\n\nmenu", "half\n\nmenu"),
        ("a", None, None),
        ("a", "", ""),
        ("small", "Menu", "Menu"),
        ("small", "Menu", "Menu"),
        *[(None, "Menu", "Menu")] * 3,
    ]
    docs = with_conflicting_columns(
        table(spark, "source string, text string, wanted string", cases),
        "n_lines",
        "host",
    )
    result = drop_boilerplate_lines(docs, max_ratio=0.5)
    rows = result.collect()
    assert len(rows) == len(cases) and all(row.text == row.wanted for row in rows)
    assert (
        sum(row.n_lines for row in rows),
        sum(row.n_dropped_lines for row in rows),
    ) == (24, 6)
    assert_input_columns_preserved(rows)
    assert not any(
        name in get_explain_output(result) for name in ("Python", "Arrow", "Pandas")
    )


def test_drops_boilerplate_from_long_pages_grouped_by_url_host(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    pages = table(
        spark,
        "url string, text string",
        [(f"http://A.test/{n}", f"{boilerplate}\nown {n}") for n in range(3)],
    )
    assert sorted(
        row.text for row in drop_boilerplate_lines(pages, url_host("url")).collect()
    ) == [f"own {n}" for n in range(3)]


def test_empty_input(spark):
    assert (
        drop_boilerplate_lines(table(spark, "source string, text string", [])).collect()
        == []
    )


def test_corpus_matches_reference_sql(spark, large_dir):
    assert_matches_reference_sql(
        boilerplate_free_texts(spark, large_dir),
        BOILERPLATE_FREE_TEXTS,
        large_dir,
        "documents",
    )

"""Detection and redaction of personally identifiable information (PII) and credentials.

``rules`` detects spans that are identifiable by format alone. ``candidates`` generates a broader set of
spans and extracts format and context features. ``boosting`` scores the candidates with boosted trees,
``training`` fits and calibrates the trees on annotated texts such as those in ``examples``, and
``redaction`` applies the full pipeline to a corpus.
"""

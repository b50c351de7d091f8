SELECT claim_id, member_oop_amount AS actual_oop
FROM $paid_claims
WHERE fill_date >= '2026-01-01' AND member_oop_amount >= 0 AND NOT was_reversed

SELECT claim_id, was_reversed FROM $paid_claims WHERE fill_date >= '2026-01-01'

-- One alert per model, case and tier above the low one.
SELECT DISTINCT run_name, modelo, case_id, risk_tier FROM {tiered_scores} WHERE risk_tier <> 'low'

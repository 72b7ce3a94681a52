SELECT h.*, CASE WHEN NOT isnan(target) THEN target END AS target
FROM house_features h JOIN fold_targets USING (row_id)
WHERE regexp_full_match(h.fold, '[0-9]+')

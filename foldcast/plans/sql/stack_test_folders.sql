SELECT row_id, row_number() OVER (ORDER BY h.fold, row_id) - 1 AS row_index,
       h.* EXCLUDE (row_id, split), CASE WHEN NOT isnan(target) THEN target END AS target
FROM house_features h LEFT JOIN fold_targets USING (row_id)
WHERE h.split = 'test'

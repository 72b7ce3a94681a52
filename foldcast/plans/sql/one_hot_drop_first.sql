SELECT row_id, split, 'wine_color_' || level AS column_name,
       (wine_color IS NOT DISTINCT FROM level)::INT AS flag
FROM (SELECT *, unnest((SELECT list(DISTINCT wine_color ORDER BY wine_color)[2:] FROM wine_features
                        WHERE split = 'train' AND wine_color IS NOT NULL)) AS level
      FROM wine_features)

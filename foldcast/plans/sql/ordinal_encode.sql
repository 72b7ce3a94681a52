WITH
-- include cells
, chosen AS (SELECT *, fold AS scope FROM cells WHERE dataset = 'house' AND numbered),
-- include ordinal_codes
SELECT * FROM (SELECT * EXCLUDE (categorical) FROM coded) PIVOT (first(result) FOR feature IN (
    'city', 'area', 'rooms', 'bathroom', 'parking_spaces', 'animal', 'furniture', 'hoa_brl',
    'rent_amount_brl', 'property_tax_brl', 'fire_insurance_brl'))

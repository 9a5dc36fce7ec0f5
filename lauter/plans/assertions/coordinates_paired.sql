-- A point has both coordinates or neither.
SELECT * FROM staged WHERE isnull(latitude) != isnull(longitude)

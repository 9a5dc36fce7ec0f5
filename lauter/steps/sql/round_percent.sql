-- Rows in planning as a percentage of closed rows, by city.
-- uses: safe_ratio
SELECT * EXCLUDE (ratio), round((100 * ratio)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS percent
FROM safe_ratio

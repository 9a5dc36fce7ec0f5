-- The deprecated state says nothing else than its successor.
SELECT * FROM cleaned WHERE state_province != deprecated_state

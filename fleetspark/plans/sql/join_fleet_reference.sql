-- Fleet rows with every reference row of the same model name; unmatched rows keep null reference columns.
SELECT f.*, r.* FROM fleet_readiness f LEFT JOIN carbon_reference r ON f.Make_and_Model = r.Vehicle_Model

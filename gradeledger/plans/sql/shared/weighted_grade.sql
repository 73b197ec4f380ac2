-- Aggregate: the unit-weighted grade, rounded half up to three places in whole numbers.
((20 * sum(units * (equivalent_grade::DECIMAL(12, 2) * 100)::BIGINT) + sum(units)) // nullif(2 * sum(units), 0)) / 1000

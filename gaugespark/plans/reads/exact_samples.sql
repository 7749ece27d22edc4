-- Samples with each finite value as a whole number of billionths.
SELECT *, if(isfinite(value), (value::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT, NULL) AS billionths FROM samples

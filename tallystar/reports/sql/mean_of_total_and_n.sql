(sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(15, 2)

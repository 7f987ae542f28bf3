({{ nearest($1 * 1000, $2) }}::DECIMAL(36, 0) * 0.1)::DECIMAL(38, 1)

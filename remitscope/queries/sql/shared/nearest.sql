(sign($1) * sign($2)
 * (((abs($1) * 200)::HUGEINT + (abs($2) * 100)::HUGEINT) // nullif((abs($2) * 200)::HUGEINT, 0)))

'$' || format('{:,}', round($1)::HUGEINT)

SELECT unnest(['drugs', 'firearms', 'stolen goods', 'weapons s1', 'weapons s60']) AS category

SELECT unnest(['drugs', 'firearms', 'stolen goods', 'weapons']) AS object_group

SELECT *
FROM unnest(['female', 'male']) AS s (sex),
    unnest(['10-17', '18-24', '25-34', 'over 34']) AS a (age_range),
    unnest(['Asian', 'Black', 'Mixed', 'White']) AS e (ethnic_group)

-- uses: labelled_households
SELECT household_key, segments, lifetime_spend, count(*) OVER () AS n_members
FROM labelled_households
WHERE list_contains(labels, 'Price Sensitive')

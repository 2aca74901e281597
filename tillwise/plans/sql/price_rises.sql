-- uses: price_observations
SELECT observed.*, (observed.level / nullif(base.level, 0) - 1) * 100 AS rise
FROM price_observations AS observed
LEFT JOIN price_observations AS base
       ON base.feed = observed.feed AND base.origin = observed.origin AND base.ym = '2023-01'

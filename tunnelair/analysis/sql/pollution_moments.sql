SELECT unnest(['pm25', 'co2', 'noise']) AS measure, unnest([pm25_mean, co2_mean, noise_mean]) AS mean,
       unnest([pm25_sd, co2_sd, noise_sd]) AS stddev
FROM norms

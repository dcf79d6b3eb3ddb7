SELECT street_key AS street_name, count(*) AS address_estimate
FROM addresses WHERE street_key IS NOT NULL GROUP BY street_key
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()

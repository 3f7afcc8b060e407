-- uses: accepted_trips
WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, vendor_id, pu_location_id, do_location_id, trip_distance, total_amount,
        tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM accepted_trips
), links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM records a JOIN records b
        ON a.trip_distance = b.trip_distance AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
        AND a.pu_location_id IS NOT DISTINCT FROM b.pu_location_id
        AND a.do_location_id IS NOT DISTINCT FROM b.do_location_id
    WHERE a.id <> b.id AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 60000000
        AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 60000000
), reached(id, member) AS (
    SELECT a, a FROM links
    UNION
    SELECT id, b FROM reached JOIN links ON member = a
)
SELECT vendor_id, pu_location_id, do_location_id, trip_distance, min(pickup) AS first_pickup,
    max(pickup) AS last_pickup, max(dropoff) AS last_dropoff, count(*) AS record_count,
    max(total_amount) AS highest_amount
FROM records JOIN (SELECT id, min(member) AS root FROM reached GROUP BY id) USING (id)
GROUP BY root, vendor_id, pu_location_id, do_location_id, trip_distance

-- One row for each time that a catalogue row names an offer.
SELECT piece_no, reporting_content_id, offer_ids, try_cast(token AS BIGINT) AS offer_id
FROM (
    SELECT *, trim(unnest(regexp_split_to_array(offer_ids, '[,.]')), ' ') AS token
    FROM (SELECT row_number() OVER () AS piece_no, * FROM content_catalog)
)
WHERE regexp_full_match(token, '[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL

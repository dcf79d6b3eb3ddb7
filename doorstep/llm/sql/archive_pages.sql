WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT *, sha1(payload) AS digits, min(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digits, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20\x7F]', '%20', 'g') AS url
FROM records

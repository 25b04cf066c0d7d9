-- Covers quoted attributes and the entity &amp;, which is all that well-formed catalog pages use.
WITH anchors AS (
    SELECT page_id, url,
           unnest(regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?i)<a\s[^>]*>')) AS tag
    FROM catalog_pages
),
links AS (
    SELECT page_id, url,
           replace(regexp_extract_all(tag, '(?i)\stitle\s*=\s*("[^"]*"|''[^'']*'')', 1)[1][2:-2], '&amp;', '&')
               AS filename,
           replace(regexp_extract_all(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*'')', 1)[1][2:-2], '&amp;', '&')
               AS href
    FROM anchors
)
SELECT page_id, filename,
       if(regexp_matches(href, '^https?://'), href, regexp_extract(url, '^[a-z]+://[^/?#]*') || '/' || ltrim(href, '/'))
           || '/download/' || filename AS url
FROM links
WHERE href IS NOT NULL AND ends_with(filename, '.csv')

WITH urls AS (
    SELECT url, count(*) AS row_count, nullif(regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)', 2), '')
        AS authority
    FROM (SELECT url FROM story_content UNION ALL SELECT url FROM article_content)
    WHERE url IS NOT NULL
    GROUP BY url
)
SELECT url, row_count, coalesce(authority, 'stories.example') AS authority_domain,
       lower(regexp_replace(authority, '^www\.', '')) AS clean_domain,
       coalesce(nullif(lower(split_part(regexp_replace(url, '^https?://', ''), '/', 1)), ''), 'unknown') AS dim_domain,
       regexp_replace(split_part(regexp_replace(lower(url), '^https?://', ''), '/', 1), '^www\.', '') AS report_domain
FROM urls

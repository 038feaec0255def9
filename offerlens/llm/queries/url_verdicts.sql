-- Every rule tried on every page: the longest site rule decides, and else the longest pattern.
WITH sites (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
patterns (pattern, regex) AS (
    VALUES ('/wp-admin/', '/wp-admin/'), ('/login^', '/login([^a-z0-9]|$)'),
        ('/checkout^', '/checkout([^a-z0-9]|$)'), ('/cart^', '/cart([^a-z0-9]|$)'),
        ('?*^sessionid=', '\?(.*[^a-z0-9])?sessionid='),
        ('^casino^', '(^|[^a-z0-9])casino([^a-z0-9]|$)')
),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
),
fits AS (
    SELECT *,
        (
            SELECT max_by(s, length(s.host || s.path)) FROM sites s
            WHERE ends_with('.' || p.host, '.' || s.host) AND starts_with(p.path, s.path)
        ) AS site,
        (
            SELECT first(pattern ORDER BY length(pattern) DESC, pattern DESC) FROM patterns
            WHERE regexp_matches(address, regex, 'is')
        ) AS pattern
    FROM parts p
)
SELECT page_id, host, path, site.host || site.path AS rule,
    coalesce(site.verdict, IF(pattern IS NULL, 'allow', 'block')) AS verdict,
    IF(site IS NULL, pattern, NULL) AS pattern
FROM fits

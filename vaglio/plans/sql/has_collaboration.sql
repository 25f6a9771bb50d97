-- 1 when the guest list holds a character that is not white space.
-- uses: cleaned_tracks
SELECT row_id, CASE WHEN regexp_matches(coalesce(featured_artists, ''),
    '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
    THEN 1 ELSE 0 END AS has_collaboration
FROM cleaned_tracks

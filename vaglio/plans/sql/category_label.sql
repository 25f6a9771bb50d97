-- Display labels of the explicit flag and the language.
-- uses: cleaned_tracks
SELECT row_id, CASE WHEN explicit THEN 'True' WHEN NOT explicit THEN 'False' ELSE 'nan' END AS explicit_label,
    coalesce("language", 'nan') AS language_label FROM cleaned_tracks

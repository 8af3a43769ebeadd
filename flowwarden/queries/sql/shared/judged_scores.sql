-- uses: top_classes
SELECT * FROM top_classes WHERE label IS NOT NULL AND prediction IS NOT NULL

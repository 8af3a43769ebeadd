-- uses: margin_scores
SELECT * FROM margin_scores

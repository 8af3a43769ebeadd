-- uses: margin_scores
SELECT *, first(macro_f1) OVER steps AS base_macro_f1, first(benign_f1) OVER steps AS base_benign_f1
FROM margin_scores
WINDOW steps AS (PARTITION BY model_name ORDER BY step_no)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(macro_f1, 12) DESC, step_no) = 1

-- uses: routed_scores
SELECT score_id, is_attack, family, prediction FROM routed_scores

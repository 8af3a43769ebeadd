-- uses: top_classes
SELECT score_id, model_name, prediction, confidence FROM top_classes

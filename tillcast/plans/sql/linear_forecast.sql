SELECT * EXCLUDE ("subset")
FROM saved_model_scoring
WHERE "subset" = 'test'

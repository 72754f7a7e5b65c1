SELECT * EXCLUDE (fault) FROM {{unbalanced_documents}} WHERE variance <> 0

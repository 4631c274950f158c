"""Expected-result SQL (DuckDB dialect) for utterance routing."""

UTTERANCE_INTENTS_SQL = """
WITH c AS (SELECT conv_id, turn, text, replace(lower(text), 'helper', '') AS cmd
           FROM conversations WHERE role = 'user'),
i AS (SELECT *, CASE WHEN contains(cmd, 'play') THEN 'play' WHEN contains(cmd, 'time') THEN 'time'
                     WHEN contains(cmd, 'who the heck is') THEN 'person' WHEN contains(cmd, 'date') THEN 'date'
                     WHEN contains(cmd, 'are u single') THEN 'single' WHEN contains(cmd, 'joke') THEN 'joke'
                     ELSE 'fallback' END AS intent FROM c)
SELECT conv_id, turn, text, intent,
       CASE intent WHEN 'play' THEN replace(cmd, 'play', '') WHEN 'person' THEN replace(cmd, 'who the heck is', '')
       END AS argument
FROM i
"""

-- The stop-word set, trimmed and lowercased.
stop_words AS (
  SELECT list(DISTINCT lower(trim(word))) AS stops FROM word_lists WHERE list = 'stop'
)

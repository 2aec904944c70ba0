SELECT item_id, title,
       list_filter(list_transform(string_split(coalesce(genres, ''), '|'), lambda x: trim(x)),
                   lambda x: length(x) > 0) AS genres
FROM track_catalog

-- Per genre: movie count and the five movies with the smallest ids.
WITH pairs AS (
    SELECT item_id, title, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT genre, count(*) AS n_movies,
       list({'item_id': item_id, 'title': title} ORDER BY item_id)[1:5] AS members
FROM pairs
WHERE genre <> '(no genres listed)'
GROUP BY genre

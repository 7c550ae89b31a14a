SELECT roster_id, CAST(61 * i AS INTEGER) AS page_offset, label, year,
       'https://ratings.example.org/players?r=' || roster_id || '&set=true&offset=' || CAST(61 * i AS VARCHAR) AS url
FROM editions, range(300) AS r(i)

SELECT *, make_timestamp(creation_date * 1000000) AS created FROM questions

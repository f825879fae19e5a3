SELECT * FROM api_responses WHERE site = 'main'

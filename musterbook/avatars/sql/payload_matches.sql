SELECT * FROM {{matching_chunks}} WHERE url <> 'https://avatars.example/avatar/'

-- The picture address of the "mail" in scope.
SELECT 'https://avatars.example/avatar/' || md5(lower(mail))
    || '?d=https%3A%2F%2Favatars.example%2Favatar%2F&s=40'

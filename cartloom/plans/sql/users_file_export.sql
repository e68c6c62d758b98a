SELECT user_id, nullif(COLUMNS(['username', 'full_name', 'sex', 'address', 'mail']), ''), birthdate FROM shop_users

"""DuckDB statements stating what the database jobs return (over ``jdbc_users``)."""

USERS_ID_1_TO_3 = "SELECT id, name, age FROM jdbc_users WHERE id BETWEEN 1 AND 3"

USER_IDS_AND_NAMES = "SELECT id, name FROM jdbc_users"

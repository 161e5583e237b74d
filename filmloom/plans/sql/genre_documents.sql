SELECT id, name FROM genre WHERE modified IS NOT NULL

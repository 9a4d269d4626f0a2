-- upsert_dim_client: follows the shared prelude in current.sql.
SELECT * FROM cur_clients

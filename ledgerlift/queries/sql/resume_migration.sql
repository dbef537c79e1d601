-- The itemized file sets after a stop within the fifth and a restart.
SELECT *, if(load_order <= 4, 1, 2) AS finished_in_run FROM generate_itemized_import

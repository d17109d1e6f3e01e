-- The laboratory records.
SELECT * FROM typed_records WHERE evidence = 'Laboratory Method'

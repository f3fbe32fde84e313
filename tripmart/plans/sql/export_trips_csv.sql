-- An export without loss reads back as the staging table.
SELECT * FROM staged

SELECT submission_id, status, if(status = 'missing_columns', absent, NULL) AS missing,
       if(status = 'valid', data_rows, NULL) AS row_count
FROM checked_sheets

SELECT submission_id, row_no, id, image, "type", center FROM sheet_rows

SELECT synid, record_pos, thumbnail, minerva FROM stored_lookup

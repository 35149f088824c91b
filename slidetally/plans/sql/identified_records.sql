SELECT record_pos, synid, has_thumbnail, has_minerva FROM identified

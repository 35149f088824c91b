SELECT id, image, "type", center, miniature, b.minerva,
       coalesce(l.thumbnail, '') AS miniature_uri, coalesce(l.minerva, '') AS minerva_uri
FROM backlog b LEFT JOIN stored_lookup l ON id = synid

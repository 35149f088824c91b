SELECT id, image, he, "convert", "type", center, miniature, minerva, cloud_provider FROM backlog

SELECT id, image, he, "convert", "type", center FROM candidates

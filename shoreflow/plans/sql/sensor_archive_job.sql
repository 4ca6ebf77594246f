-- include: validate_layout_a_rows

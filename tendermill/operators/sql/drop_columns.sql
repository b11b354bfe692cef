SELECT * EXCLUDE (tipo_adquisicion, descripcion, codigo_onu) FROM tender_lines

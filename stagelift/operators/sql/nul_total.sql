-- All staged cells that hold U+0000.
SELECT dirty_cells FROM {{nul_profile}}

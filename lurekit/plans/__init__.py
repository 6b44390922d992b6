"""Jobs as functions of (spark, folder of tables), and reference SQL for them."""

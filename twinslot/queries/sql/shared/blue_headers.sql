SELECT * EXCLUDE (slot) FROM bkpf WHERE slot = 'blue'

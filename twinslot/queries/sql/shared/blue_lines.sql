SELECT * EXCLUDE (slot) FROM bseg WHERE slot = 'blue'
